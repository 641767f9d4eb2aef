"""Test data helpers for the text operators. All texts in this directory are synthetic."""

from random import Random

from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {
    "aa": "ka lo mi tu ren sa po ni".split(),
    "bb": "sch ü ber zig öff eck wur dt".split(),
    "cc": "да ро ви жен ку ст ял пы".split(),
}


def table(spark, schema_ddl, rows=()):
    return make_df(spark, StructType.fromDDL(schema_ddl), rows)


def documents(spark, texts):
    """Build a documents DataFrame from (doc_id, text) tuples or plain texts, which use their index as the ID."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return table(spark, "doc_id long, text string", rows)


def generate_text(seed, num_words, language="aa"):
    """Generate random words of one to four syllables, so that some are common and most are rare."""
    rng = Random(f"{seed} {language}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def replace_random_words(text, seed, num_edits):
    """Replace `num_edits` randomly chosen words with new, unique words."""
    rng, words = Random(seed), text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"new{seed}at{position}"
    return " ".join(words)


def add_conflicting_columns(df, *column_names):
    """Add dummy columns whose names collide with those an operator uses."""
    return df.withColumns(dict.fromkeys(column_names, lit("clash")))
