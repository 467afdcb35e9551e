"""Small test corpora. All texts are synthetic, including the malformed ones."""

import random
import re
import string
from collections.abc import Callable, Iterable

import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tagtide.llm.byte_pairs import SPLIT_PATTERN, read_ranks
from tagtide.llm.queries import BYTE_RANKS, VOCABULARY
from tagtide.llm.tokens import get_tokenizer_path
from tests.builders import make_df

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeiou"]
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    " Two\twords\n",
    "É é İ ΣΑΣ \u212a 😀 no\u00a0break wide\u2003gap next\u0085line unit\x1fsep nul\x00byte",
    "e\u0301 \u0301 it's 'll 2024 <|endoftext|> x<|startoftext|>y",
    "x" * 3000,
]


def generate_text(seed: object, num_words: int) -> str:
    """Generate a text of synthetic words, deterministic for a given seed."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def split(
    text: str | None, lower: bool = False, pattern: str = r"[^\x20\x09-\x0D]+"
) -> list[str]:
    return re.findall(pattern, (text or "").translate(_LOWER) if lower else text or "")


def documents(spark: SparkSession, records: Iterable[tuple]) -> DataFrame:
    return make_df(spark, "doc_id bigint, text string", records)


def with_conflicting_columns(df: DataFrame, names: str) -> DataFrame:
    """Add columns whose names collide with an operator's output or intermediate columns."""
    return df.withColumns({name: lit("other") for name in names.split()})


def token_ids(
    texts: list[str | None], eos_id: int, name: str = VOCABULARY
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [eos_id]
        for text in texts
    ]


def byte_pair_encoder(name: str = BYTE_RANKS) -> Callable[[str], list[int]]:
    vocabulary = {
        "mergeable_ranks": read_ranks(get_tokenizer_path(name)),
        "special_tokens": {},
    }
    return tiktoken.Encoding(name, pat_str=SPLIT_PATTERN, **vocabulary).encode_ordinary


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
