"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, processes the full output of the previous stage, and is written to Parquet
before the next one starts. All stages but the last preserve the input schema, including extra columns. Empty input
produces empty output, and text is never truncated.

:func:`run` returns the piece manifest. :func:`build`, which backs this file's CLI, also persists the token ids.
"""

import argparse
from collections.abc import Callable, Sequence
from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import language_id, line_dedup, mixing, packing, simhash
from skyledger.llm.queries import read_table, get_tokenizer_path
from skyledger.session import build_session
from skyledger.sources.folders import Folder
from skyledger.sources.generations import current_generation, new_generation
from skyledger.sources.scratch import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on ``lang`` and drop documents where no language covers half of the words.

    Null, empty and other texts without letters are dropped. Duplicate rows and rows with a null ``lang`` or id are
    scored on their text like any other row.
    """
    return language_id.filter_by_language_score(docs, language_id.train(docs))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove long lines shared by five or more documents from all but the newest, and recompute ``n_chars``.

    No rows are dropped, even if all their lines are removed. Null text becomes empty, and duplicate rows get the
    same result.
    """
    cleaned = line_dedup.apply_bitmaps(docs, line_dedup.build_keep_bitmaps(docs))
    row = (
        F.col("row")
        .withField("text", F.col("kept_text"))
        .withField("n_chars", F.length("kept_text").cast("long"))
    )
    return cleaned.select(row.alias("row")).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents by SimHash (4-word shingles, Hamming distance <= 4) and keep the smallest id per cluster.

    Null and empty texts form one cluster, and duplicate rows collapse to one. A null id is kept only if its cluster
    has no other id.
    """
    return simhash.drop_near_duplicates(
        docs, simhash.SimHashConfig(shingle_words=4, radius=4)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the corpus to the same token count with flatter source weights, and sort it in training order.

    Large sources are downsampled, and small ones are upsampled up to four times. Null sources are treated as one
    source, and null or empty text counts as one token.
    """
    return mixing.sort_in_training_order(mixing.sample_mixture(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack the sampled documents, returning one row per piece with its sequence, step and rank.

    Null or empty text becomes a single end token, and a document that was sampled twice is packed twice.
    """
    return packing.build_piece_manifest(
        packing.pack_documents(docs, get_tokenizer_path())
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply :data:`STAGES` to the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def build(
    spark: SparkSession, data_dir: str, output_dir: str, tokenizer: str | None = None
) -> packing.PackedDataset:
    """Write the training set to ``output_dir``: each stage's documents, the token ``sequences`` and their ``schedule``.

    An interrupted build resumes after the last completed table, and a completed build is only read back. Raises
    ``ValueError`` if the existing build was started with a different ``data_dir`` or ``tokenizer`` file.
    """
    output = Folder(spark, output_dir)
    docs = read_table(spark, data_dir)
    inputs = {
        "data_dir": Folder(spark, data_dir).uri(),
        "tokenizer": tokenizer or get_tokenizer_path(),
    }
    if (stored_inputs := (output / "inputs.json").settle(inputs)) != inputs:
        raise ValueError(
            f"{output} holds a build from {stored_inputs['data_dir']} with {stored_inputs['tokenizer']}"
        )
    for name, stage in STAGES[:-1]:
        docs = _load_or_compute(output / name, partial(stage, spark, docs, data_dir))
    sequences = _load_or_compute(
        output / "sequences", partial(packing.fill_sequences, docs, inputs["tokenizer"])
    )
    return packing.PackedDataset(
        sequences,
        _load_or_compute(
            output / "schedule", partial(packing.balance_steps, sequences)
        ),
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run :func:`build` with the command-line arguments and print the sequence count per tier."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument(
        "output_dir", help="a new folder, or that of a build to go on with"
    )
    parser.add_argument(
        "--tokenizer",
        help="a tokenizer's JSON file; by default the one in TOKENIZER_DIR",
    )
    parser.add_argument(
        "--cores", type=int, help="run on so many local threads instead of a cluster"
    )
    arguments = parser.parse_args(argv)
    packed = build(
        build_session(arguments.cores),
        arguments.data_dir,
        arguments.output_dir,
        arguments.tokenizer,
    )
    packed.sequences.groupBy("tier").count().orderBy("tier").show()


def _load_or_compute(folder: Folder, compute: Callable[[], DataFrame]) -> DataFrame:
    """Read the committed table in ``folder``, or compute and save it if missing. Incomplete writes are ignored."""
    with suppress(LookupError):
        return folder.spark.read.parquet(current_generation(folder).path)
    with new_generation(folder) as generation:
        return generation.save(compute())


if __name__ == "__main__":
    main()
