"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, create_map, lit

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstv" for vowel in "aeioué"]

# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMN_NAMES = """
    row hash word bits cell key rank shard node class size group end start number label draw score
    verdict text_hash text_sha256 digest merit kept keep_id ids units spans part count _salt _slice
""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "?! ~ ~~",
    "a",
    "\x00\x00 nul\x00",
    "  two  spaces \n\n\t tab \r\n line  ",
    "It's we'LL they've 'em don't",
    "ÀÉÎ İstanbul STRAßE ΟΔΟΣ é ́",
    "no  break \n em　 \u0085 next \x1c\x1f unit",
    "日本語のテキスト 😀👩‍👩‍👧 ٣٤٥ ½ 12345",
    "a<|endoftext|>b  <|endoftext|> <|startoftext|> <|ENDOFTEXT|>",
]


def generate_text(seed: object, num_words: int = 120) -> str:
    """Generate sentences and lines of random words. Different seeds share no long substring."""
    rng = random.Random(repr(seed))
    separators = rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 4, 1], k=num_words)
    text = "".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) + separator
        for separator in separators
    )
    return text.strip()


def replace_random_words(text: str, num_replacements: int, seed: object) -> str:
    """Replace ``num_replacements`` randomly chosen words with new random words."""
    rng = random.Random(repr(seed))
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"x{rng.getrandbits(40):x}"
    return " ".join(words)


def lowercase_words(text: str | None) -> list[str]:
    """Split the text into lowercase alphanumeric words."""
    return re.findall(r"[^\W_]+", (text or "").lower())


def documents(spark: SparkSession, rows) -> DataFrame:
    """Create a DataFrame from (doc_id, text) rows, with extra columns to test name collisions."""
    df = spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(3)
    values = [
        None if i % 2 else name for i, name in enumerate(CONFLICTING_COLUMN_NAMES)
    ]
    extra_cols = {
        name: lit(value).cast("string")
        for name, value in zip(CONFLICTING_COLUMN_NAMES, values)
    }
    return df.withColumns({**extra_cols, "a.b": create_map(lit("k"), col("doc_id"))})


def make_labels_df(spark: SparkSession, rows) -> DataFrame:
    """Create a DataFrame from (doc_id, label) rows."""
    return spark.createDataFrame(list(rows), "doc_id long, label int")


def id_sort_key(row: tuple) -> tuple:
    """Return a key that sorts rows by id, nulls last."""
    return row[0] is None, row[0] or 0
