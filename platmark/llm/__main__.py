"""Run a built-in corpus job and write its result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from platmark.llm import queries
from platmark.runtime import session_builder

JOBS = (
    queries.bpe_round_trip,
    queries.mixing_rates,
    queries.warc_round_trip,
    queries.quality_scores,
    queries.simhash_components,
    queries.nearest_neighbours,
    queries.language_model_scores,
    queries.toxicity_scores,
    queries.packed_sequences,
    queries.embedding_components,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected job."""
    jobs = {job.__name__: job for job in JOBS}
    parser = argparse.ArgumentParser("platmark.llm", description=__doc__)
    parser.add_argument("job", choices=jobs)
    parser.add_argument(
        "--input", required=True, help="folder with the corpus's Parquet tables"
    )
    parser.add_argument("--output", required=True, help="new folder for the result")
    options = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or session_builder().getOrCreate()
    jobs[options.job](spark, options.input).write.parquet(options.output)


if __name__ == "__main__":
    main()
