"""Tests that pickled task code loads on executors that do not have this package installed."""

import subprocess
import sys

from pyspark import cloudpickle

from dipwatch.llm import (
    collocations,
    decontamination,
    exact_dedup,
    fixity,
    katz,
    language_id,
    line_dedup,
    near_dedup,
    routes,
    tokens,
    warc,
)
from dipwatch.llm import substring_dedup as substrings

TASK_CODE = [
    near_dedup.shingle_sets,
    *(
        near_dedup._compute_signatures,
        near_dedup._verify_candidates,
        near_dedup.MinHashConfig(),
    ),
    *(
        substrings._build_segment_index,
        substrings._search_shards,
        exact_dedup._chunk_documents,
        line_dedup._close_within_batches,
    ),
    *(
        katz._aggregate_shard_counts,
        katz._context_masses,
        katz._score_block,
        routes._fan_out_replies,
        routes.Route.between(9, 9, 3),
    ),
    *(
        decontamination._compute_tilings,
        language_id._fit_linear_svm,
        language_id._classify_vectors,
        fixity._build_merkle_trees,
        warc._iter_records,
    ),
    *(
        collocations._fingerprint_block,
        collocations._summarize_shards,
        collocations._count_block_phrases,
        tokens._tokenize_batches,
    ),
]
EXECUTOR_SCRIPT = """
import pickle, sys
import pyarrow as pa
sys.modules["dipwatch"] = None
shingle_sets, *_ = pickle.load(sys.stdin.buffer)
print(shingle_sets(pa.array(["a b c", None]), 2).lengths.tolist())
"""


def test_task_code_loads_without_the_package():
    result = subprocess.run(
        [sys.executable, "-c", EXECUTOR_SCRIPT],
        input=cloudpickle.dumps(TASK_CODE),
        capture_output=True,
    )
    assert result.stdout == b"[2, 0]\n", result.stderr.decode()
