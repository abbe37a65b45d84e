"""Run one corpus job and show the first rows of its result."""

import sys

from tablerecon.cli import run_job
from tablerecon.llm import queries

JOBS = (
    queries.quality_scores,
    queries.corpus_languages,
    queries.near_duplicate_documents,
    queries.embedding_duplicates,
    queries.language_model_scores,
    queries.piece_round_trip,
    queries.pack_documents,
    queries.shard_documents,
)

if __name__ == "__main__":
    sys.exit(run_job(__package__, JOBS))
