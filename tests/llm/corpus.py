"""Small synthetic corpora for tests."""

import re
from collections.abc import Sequence
from functools import cache
from os import environ
from pathlib import Path
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from bookmart.llm.text import WORD_PATTERN, TextBlock
from bookmart.llm.tokens import Vocabulary
from tests.helpers import create_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"

# Output and internal column names used by the operators, for testing name collisions.
CONFLICTING_COLUMNS = """key doc row place size copies kept score counts label result node digest start length
    ids offset number target weight host path rule verdict words n_words tie_break a.b""".split()

_SYLLABLES = "ba de ki lo mu ran sel tor vin wes".split()


def generate_text(
    seed: int, num_words: int, syllables: Sequence[str] = _SYLLABLES
) -> str:
    """Generate random text with ten words per sentence and forty words per line."""
    rng = Random(seed)
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    separators = [
        ".\n" if n % 40 == 39 else ". " if n % 10 == 9 else " "
        for n in range(num_words)
    ]
    return "".join(
        word + separator for word, separator in zip(words, separators)
    ).strip()


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "É é \u212a İ ß 東京 😀 e\u0301 \x00 \x1f \ufeff",
    "no\xa0break\u2003 wide\x85 \u3000\n\n  end ",
    "line\nline\n \n \nline\r\nLine\nline",
    "it's <|endoftext|> 'twas, a.m., 3.14 #*$%&|<> !!",
    "again " * 30,
    "x" * 20_000,
    generate_text(0, 120_000),
]


def edge_case_rows() -> list[tuple]:
    """Return edge-case and regular documents, with nulls in every column, ties and duplicates."""
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 30 + seed) for seed in range(1, 9)),
    ]
    rows = [
        (n, text, ["aa", None][n % 2], ["b", None, "A"][n % 3])
        for n, text in enumerate(texts)
    ]
    null_id_rows = [(None, generate_text(20, 50), "aa", "b"), (None, None, None, None)]
    return [
        *rows,
        rows[-1],
        rows[-1],
        (3, generate_text(21, 50), "aa", "b"),
        *null_id_rows,
    ]


def create_documents_df(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    return with_conflicting_columns(
        create_df(spark, DOCUMENTS_SCHEMA, rows).repartition(3)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[lit(name).alias(name) for name in CONFLICTING_COLUMNS])


def make_text_block(texts: Sequence[str | None]) -> TextBlock:
    return TextBlock([(text or "").encode() for text in texts])


def split_words(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


def lowered(text: str | None) -> str:
    return (text or "").encode().lower().decode()


@cache
def ids_of(text: str | None, vocabulary: Vocabulary) -> list[int]:
    """Return the token ids of the full text, followed by the EOS token id."""
    encoded = _tokenizer(vocabulary.path).encode(text or "", add_special_tokens=False)
    return [*encoded.ids, vocabulary.end_id]


@cache
def _tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(str(Path(environ["TOKENIZER_DIR"], name)))
