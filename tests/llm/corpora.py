"""Small test corpora. All text is synthetic."""

import random
import re

from pyspark.sql import functions as F

from framecast.sources.rows import create_local_dataframe

SCHEMA = "doc_id bigint, text string, lang string, source string"

# Names that collide with the operators' internal columns, plus one that requires quoting.
COLLIDING_COLUMNS = (
    *(
        "doc_key",
        "_doc_key",
        "text_hash",
        "stratum",
        "tokens",
        "kept",
        "spans",
        "start",
        "kind",
        "host",
        "features",
    ),
    *(
        "size",
        "Key",
        "number",
        "task",
        "unit",
        "copies",
        "node",
        "digest",
        "place",
        "item_id",
        "weight",
        "a.b",
    ),
)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, word_count):
    """Generate ``word_count`` random words with occasional line breaks."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices("abcdefghiklmnoprstuwéß", k=rng.randint(2, 8)))
        for _ in range(word_count)
    )
    return "".join(word + rng.choice(" " * 20 + "\n") for word in words).strip()


def make_edge_case_rows():
    """Return rows covering nulls in each column, blank and very long texts, and duplicate rows and IDs."""
    return [
        (9001, None, "en", "web"),
        (9002, "", None, None),
        (9003, " \t\r\n\x0b\x0c", "en", "web"),
        (9004, generate_text("long", 40_000), "en", "books"),
        (None, generate_text("no id", 40), "de", None),
        (None, generate_text("no id either", 40), None, "web"),
        *[(9005, generate_text("twice", 50), "en", "web")] * 2,
        (9006, generate_text("one", 30), "fr", "wiki"),
        (9006, generate_text("other", 30), "fr", "wiki"),
        (9007, "\U0001f600 no break İstanbul \x00 中文", "zh", "\U0001f600"),
    ]


def documents(spark, rows, clashing=True):
    """Create a multi-partition DataFrame from ``(doc_id, text[, lang, source])`` rows.

    Includes ``COLLIDING_COLUMNS`` as extra columns when ``clashing`` is true.
    """
    docs = create_local_dataframe(
        spark, [(*row, "en", "web")[:4] for row in rows], SCHEMA
    ).coalesce(3)
    return docs.select(
        "*", *[F.lit("extra").alias(name) for name in COLLIDING_COLUMNS if clashing]
    )


def labels(spark, rows):
    return create_local_dataframe(spark, rows, "doc_id bigint, quality int")


def benchmark(spark, rows):
    return create_local_dataframe(spark, rows, "item_id bigint, text string")
