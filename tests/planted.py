"""Synthetic browsing histories with label-specific domains."""

import random

from tests.odd_tables import make_visits

LABELS = ["F:18-24", "M:25-34", "M:>=55"]


def generate_urls_for_label(label: str, count: int, rng: random.Random) -> list[str]:
    """Generate URLs, about half of which are specific to the label."""
    label_urls = [
        f"http://own{LABELS.index(label)}-{letter}.example/" for letter in "abcd"
    ]
    shared_urls = [
        f"http://www.{name}.example/x" for name in ("mail", "news", "video", "wiki")
    ]
    return [rng.choice(label_urls), *rng.choices(label_urls + shared_urls, k=count - 1)]


def generate_labeled_histories(n_users: int = 150) -> list[tuple]:
    """Generate ``(uid, gender_age, visits)`` rows; half of the users have the first label."""
    rng = random.Random(3)
    labels = [LABELS[max(0, i % 4 - 1)] for i in range(n_users)]
    return [
        (f"person-{i}", label, make_visits(*generate_urls_for_label(label, 8, rng)))
        for i, label in enumerate(labels)
    ]
