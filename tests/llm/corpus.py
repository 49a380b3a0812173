"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.sources.literals import create_literal_df

SYLLABLES = {
    "xa": ("ta", "ri", "no", "ke", "su", "ma", "li", "po"),
    "xb": ("sch", "ung", "ber", "öt", "wen", "dra", "pf", "gel"),
    "xc": ("ción", "que", "za", "ño", "vu", "ej", "cha", "ió"),
}

# Names that the operators use for their intermediate columns.
CLASHING_NAMES = (
    *"row document position lines line flips fingerprint component rest found holder id number label".split(),
    *"score spans epoch block weight tokens left turn node signatures ids tier host site count".split(),
)

_TEXTS_WITHOUT_LETTERS = (None, "", " \t\n", "12345 !!!")
EDGE_CASE_TEXTS = (
    *_TEXTS_WITHOUT_LETTERS,
    "one",
    "Ünï 漢字 😀 İx ΟΔΟΣ\u00a0e\u0301\x00\x1c\x85z",
    "a\r\nB\x0bc\x0cd e\n",
)


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from ``rows``, padding short rows with nulls."""
    fields = StructType.fromDDL(schema)
    return create_literal_df(
        spark, [(*row, *[None] * (len(fields) - len(row))) for row in rows], fields
    )


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    """Add a column for each name in ``CLASHING_NAMES``, with that name as its value."""
    return rows.withColumns({name: F.lit(name) for name in CLASHING_NAMES})


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text[, lang[, source]])`` rows and add the clashing columns."""
    return with_clashing_columns(
        table(
            spark,
            "doc_id long, text string, lang string, source string, n_chars long",
            rows,
        )
    )


def generate_text(seed: object, num_words: int, language: str = "xa") -> str:
    """Generate ``num_words`` random words in a synthetic language."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_replacements: int) -> str:
    """Return ``text`` with ``num_replacements`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"edit{seed}"
    return " ".join(words)


def load_sample_rows(data_dir: str, name: str = "documents") -> list[dict]:
    """Read a sample table as a list of dicts."""
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def min_id_per_component(
    ids: Sequence[int | None], edges: Iterable[tuple[int, int]]
) -> list[int | None]:
    """Return the smallest id in each element's connected component. ``edges`` are pairs of indices into ``ids``."""
    components = [{index} for index in range(len(ids))]
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            for index in merged:
                components[index] = merged
    return [
        min((ids[index] for index in component if ids[index] is not None), default=None)
        for component in components
    ]


def uses_python_workers(rows: DataFrame) -> bool:
    """Return whether the physical plan of ``rows`` executes anything outside the JVM."""
    plan = rows._jdf.queryExecution().executedPlan().toString()
    return any(name in plan for name in ("Python", "Pandas", "Arrow", "ExistingRDD"))
