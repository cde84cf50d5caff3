"""Helpers for building small test corpora. All text is generated from random syllables."""

import re
from random import Random

import pyarrow.parquet as pq

from tests.tables import local

SYLLABLES = {
    "aa": "ka lo mi ta ne su ri po".split(),
    "bb": "sch ung ver keit ach ein berg tz".split(),
    "cc": "eau oi é que ment ier ç aux".split(),
}
# Names that the operators use for their output and temporary columns.
CONFLICTING_COLUMNS = (
    "score kept rejected shard slot node content span cuts ids start version component bucket "
    "licence item_id keep_id _hash _content _verdict _key _part _row _turn _key_hash _carried"
).split()


def words(num_words, seed, language="aa"):
    rng = Random(seed)
    syllables = (
        rng.choices(SYLLABLES[language], k=rng.randint(2, 4)) for _ in range(num_words)
    )
    return [*map("".join, syllables)]


def generate_text(num_words, seed, language="aa", sentence_words=8):
    """Generate random sentences totalling `num_words` words."""
    tokens = words(num_words, seed, language)
    sentences = (
        tokens[i : i + sentence_words] for i in range(0, num_words, sentence_words)
    )
    return " ".join(" ".join(sentence).capitalize() + "." for sentence in sentences)


def apply_random_edits(text, num_edits, seed):
    """Return the text with random words replaced, inserted or deleted."""
    rng, tokens = Random(seed), text.split()
    for word in words(num_edits, seed, "bb"):
        i = rng.randrange(len(tokens))
        tokens[i : i + 1] = rng.choice([[word], [word, tokens[i]], []])
    return " ".join(tokens)


def plain_words(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def documents(spark, texts, partitions=3):
    """Create a DataFrame from (doc_id, text) pairs or from texts, which get their index as id."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return local(spark, "doc_id long, text string", rows).repartition(partitions)


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *(f"'theirs' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def collect_by_doc_id(df):
    return {row["doc_id"]: row for row in df.toArrow().to_pylist()}


def read_table_rows(data_dir, table_name="documents"):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
