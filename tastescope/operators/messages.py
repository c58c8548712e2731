"""Parse and aggregate JSON visit messages (a ``uid`` and its ``visits``) in batch or streaming."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastescope.functions.planning import evaluate_once
from tastescope.functions.times import hour_start
from tastescope.operators.visits import flatten_visits, with_domain
from tastescope.sources.schemas import VISITS

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}


def decode_messages(records: DataFrame) -> DataFrame:
    """Decode each binary ``payload`` into ``status``, ``uid`` and ``visits`` columns.

    The status is ``malformed`` unless the payload is exactly one well-formed UTF-8 JSON object,
    in which case it is ``no_uid`` or ``ok``. Values of the wrong type are read as null.
    """
    hashed = records.withColumn("seal", evaluate_once(F.sha2("payload", 256)))
    parsed = hashed.withColumn(
        "typed", evaluate_once(_parse_payload(f"uid:string,visits:{VISITS}"))
    )
    # Parsing with the full schema reports syntax errors and type mismatches the same way. Reparse
    # only the failed records, without the visits field, to distinguish the two.
    sender = F.when(
        F.col("typed.error").isNull(), _extract_sender(F.col("typed"))
    ).otherwise(_extract_sender(_parse_payload("uid:string")))
    validated = parsed.withColumn("sender", evaluate_once(sender))
    is_object = F.col("sender").isNotNull()
    status = (
        F.when(~is_object, "malformed")
        .when(F.col("sender.uid").isNull(), "no_uid")
        .otherwise("ok")
    )
    return validated.select(
        *records.drop("payload").columns,
        status.alias("status"),
        "sender.uid",
        F.when(is_object, F.get("typed.values", 1)["visits"]).alias("visits"),
    )


def valid_messages(records: DataFrame) -> DataFrame:
    """Return decoded messages with a non-null ``uid``; missing visits become an empty array."""
    valid = decode_messages(records).filter(F.col("uid").isNotNull()).drop("status")
    return valid.withColumn("visits", F.coalesce("visits", F.array()))


def url_counts(messages: DataFrame) -> DataFrame:
    """Count URLs per user as ``(uid, url, n)``; the null-URL row holds the user's message count."""
    urls = F.array_append(F.array_compact("visits.url"), F.lit(None).cast("string"))
    user_urls = messages.select("uid", F.explode(urls).alias("url"))
    return user_urls.groupBy("uid", "url").agg(F.count("*").alias("n"))


def listed_urls(counts: DataFrame) -> DataFrame:
    """Aggregate ``url_counts`` to ``(uid, n_messages, urls)``, expanding duplicate URLs last."""
    has_url = F.col("url").isNotNull()
    entries = F.sort_array(F.collect_list(F.when(has_url, F.struct("url", "n"))))
    urls = F.flatten(
        F.transform(entries, lambda e: F.array_repeat(e.url, e.n.cast("int")))
    )
    n_messages = F.sum(F.when(~has_url, F.col("n"))).alias("n_messages")
    return counts.groupBy("uid").agg(n_messages, urls.alias("urls"))


def url_histories(messages: DataFrame) -> DataFrame:
    """Return ``(uid, n_messages, urls)`` with each user's URLs sorted and duplicates preserved."""
    return listed_urls(url_counts(messages))


def distinct_visits(messages: DataFrame) -> DataFrame:
    """Deduplicate visits on ``(uid, visit_ms, url)`` and count occurrences, dropping nulls."""
    visits = flatten_visits(messages.select("uid", "visits")).dropna()
    return visits.groupBy("uid", "visit_ms", "url").agg(
        F.count("*").alias("n_received")
    )


def hourly_domain_counts(messages: DataFrame) -> DataFrame:
    """Count visits per domain and event-time hour, regardless of arrival time."""
    visits = flatten_visits(messages.select("visits")).filter(F.col("visit_ms") >= 0)
    hour = hour_start(F.col("visit_ms")).alias("hour_ms")
    return (
        with_domain(visits).groupBy(hour, "domain").agg(F.count("*").alias("n_visits"))
    )


def _parse_payload(fields_ddl: str) -> Column:
    """Parse the payload inside an envelope, since ``from_json`` alone ignores trailing text.

    The payload is placed between two sentinels holding its digest. A payload cannot contain its own
    digest, so it cannot forge a sentinel to close the envelope or open another.
    """
    text = F.try_validate_utf8(F.col("payload").cast("string"))
    sentinel = F.concat(F.lit('{"seal":"'), "seal", F.lit('"}'))
    envelope = F.concat(
        F.lit('{"values":['),
        sentinel,
        F.lit(","),
        text,
        F.lit(","),
        sentinel,
        F.lit("]}"),
    )
    schema = f"`values` array<struct<seal:string,{fields_ddl}>>, error string"
    return F.from_json(envelope, schema, STRICT_JSON_OPTIONS)


def _extract_sender(envelope: Column) -> Column:
    """Return a ``uid`` struct if the envelope wraps exactly one valid object, otherwise null."""

    def unwrap(parsed: Column) -> Column:
        header, message, trailer = (
            F.get(parsed["values"], index) for index in range(3)
        )
        sentinels_match = (header["seal"] == F.col("seal")) & (
            trailer["seal"] == F.col("seal")
        )
        is_valid = parsed["error"].isNull() & sentinels_match & message.isNotNull()
        return F.when(is_valid, F.struct(message["uid"].alias("uid")))

    return F.transform(F.array(envelope), unwrap)[0]
