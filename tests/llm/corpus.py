"""Helpers for building small test corpora. All texts are synthetic."""

import random

from pyspark.sql import functions as F

from tenura.llm.tables import DOCUMENTS
from tenura.operators.relations import local_table

SYLLABLES = {
    "en": "th he in er an re on at ed ing ou wh ly".split(),
    "de": "sch ein ung keit ver ü ä ß lich ge pf zu".split(),
    "fr": "eau é è ment ç oi que aux eux ier ê elle".split(),
    "ru": "ст но то на ен ов ни ра во ко ый".split(),
}
# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    *(
        "fingerprint",
        "component_id",
        "node",
        "root",
        "score",
        "lang_pred",
        "secrets",
        "blob",
        "rules",
        "ids",
        "length",
    ),
    *(
        "start",
        "piece",
        "label",
        "content",
        "size",
        "_salt",
        "_blob",
        "_rank",
        "_language",
        "_secrets",
        "odd.name",
    ),
    *("own", "other", "smallest"),
)


def random_words(count, seed=0, lang="en"):
    rng = random.Random(f"{lang}{seed}")
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(count)
    ]


def random_text(word_count, seed=0, lang="en"):
    return " ".join(random_words(word_count, seed, lang))


def make_documents(spark, rows):
    """Create a documents DataFrame with three partitions from (doc_id, text) or (doc_id, text, lang) tuples."""
    data = [
        (doc_id, text, (*lang, None)[0], None, None if text is None else len(text))
        for doc_id, text, *lang in rows
    ]
    return local_table(spark, data, DOCUMENTS.ddl).repartition(3)


def with_conflicting_columns(df):
    return df.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMN_NAMES})


def collect_sorted(df, *columns):
    """Collect the rows as tuples in a deterministic order, independent of the query plan."""
    return sorted(
        (tuple(row) for row in (df.select(*columns) if columns else df).collect()),
        key=repr,
    )


def sort_rows(rows):
    return sorted(rows, key=repr)
