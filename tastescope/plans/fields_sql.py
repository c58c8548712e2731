"""DuckDB expressions for the parsing rules shared by the ``*_sql`` modules."""

WHITESPACE = r"[\x09-\x0D\x20]"
NOT_WHITESPACE = r"[^\x09-\x0D\x20]"

_DOMAIN_LABEL_PATTERN = "[%a-zA-Zа-яА-Я0-9-]+"
_DOMAIN_PATTERN = rf"^https?(?::|%3A)//(?:www\.)?((?:{_DOMAIN_LABEL_PATTERN}\.)+{_DOMAIN_LABEL_PATTERN})\.?/"

# Matches one complete or truncated UTF-8 sequence in upper-case hexadecimal.
_UTF8_SEQUENCE = "(?:C[2-9A-F]|D.)[89AB].|E.(?:[89AB].){1,2}|F[0-4](?:[89AB].){1,3}|.."


def parse_integer(text: str, data_type: str = "BIGINT") -> str:
    """Return SQL that parses ``text`` as a decimal integer, yielding null if it is invalid."""
    return f"if(regexp_full_match({text}, '[+-]?[0-9]+'), TRY_CAST({text} AS {data_type}), NULL)"


def strict_domain(url: str) -> str:
    """Return SQL that extracts the strict domain of ``url``, yielding null if there is none."""
    return f"nullif(regexp_extract(replace({url}, '%2F', '/') || '/', '{_DOMAIN_PATTERN}', 1), '')"


def heuristic_domain(url: str) -> str:
    """Return SQL for the heuristic domain of ``url``; character classes replace lookahead."""
    host = f"regexp_extract(coalesce({url}, ''), '[a-gi-oqru-z.-][a-z.-]*')"
    return f"regexp_extract({host}, '[a-z][a-vx-z-][a-z.-]*')"


def percent_decode(text: str) -> str:
    """Return SQL that percent-decodes ``text``, replacing invalid bytes with U+FFFD."""
    hex_digits = f"""upper(array_to_string(list_transform(
        regexp_extract_all({text}, '%..|.'),
        lambda piece: if(piece[1] = '%', piece[2:], hex(encode(piece)))), ''))"""
    return f"""if(contains(regexp_replace({text}, '%[0-9A-Fa-f]{{2}}', '', 'g'), '%'), {text},
        array_to_string(list_transform(
            regexp_extract_all({hex_digits}, '{_UTF8_SEQUENCE}'),
            lambda bytes: coalesce(TRY(decode(unhex(bytes))), chr(65533))), ''))"""


def affinity_order(a: str = "a", n: str = "n") -> str:
    """Return an ORDER BY list that sorts by the exact value of ``a² / n``, descending."""
    a_squared = f"({a}::HUGEINT * {a})"
    return f"{a_squared} // {n} DESC, ({a_squared} % {n}) / {n} DESC"
