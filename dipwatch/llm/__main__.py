"""Command-line interface for the corpus jobs: ``python -m dipwatch.llm <job> <input folder> [--save FOLDER]``."""

import sys
from collections.abc import Sequence
from datetime import datetime

from dipwatch.cli import build_job_parser, run_job
from dipwatch.llm import queries

JOBS = (
    queries.exact_duplicate_groups,
    queries.near_duplicate_groups,
    queries.repeated_substrings,
    queries.repeated_lines,
    queries.document_languages,
    queries.language_model,
    queries.benchmark_leaks,
    queries.url_verdicts,
    queries.language_model_scores,
    queries.source_mix,
    queries.top_collocations,
    queries.packed_pieces,
    queries.training_sequences,
    queries.dataset_manifest,
    queries.verified_documents,
    queries.archived_pages,
    queries.archive_audit,
)
OPTIONS = {
    "tokenizer_dir": {
        "help": "folder of the tokenizer's file (default: TOKENIZER_DIR)"
    },
    "manifest_dir": {"help": "the saved result of dataset_manifest"},
    "archive_dir": {"help": "new folder for the archive"},
    "captured_at": {
        "type": datetime.fromisoformat,
        "help": "when the pages were fetched, in UTC",
    },
    "replicas": {
        "type": lambda pair: pair.split("=", 1),
        "nargs": "*",
        "metavar": "NAME=FOLDER",
    },
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one corpus job and return the exit status."""
    jobs_by_name = {job.__name__: job for job in JOBS}
    parser = build_job_parser(
        "dipwatch.llm",
        "Preparation of text corpora for model training.",
        jobs_by_name,
        OPTIONS,
    )
    return run_job(parser, argv)


if __name__ == "__main__":
    sys.exit(main())
