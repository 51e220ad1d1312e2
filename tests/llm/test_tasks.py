"""Test that code shipped to executors can be unpickled without the library installed."""

from __future__ import annotations

import subprocess
import sys

from pyspark import cloudpickle

from reelmart.llm import (
    articles,
    bpe,
    embedding_links,
    groups,
    mixing,
    neighbours,
    tiles,
)
from reelmart.llm.min_max_hash import MinMaxHash


def test_task_code_unpickles_without_library_installed():
    task_callables = [
        articles.main_text,
        bpe.Tokenizer,
        embedding_links.CosineSearch,
        groups._contract_edges,
        mixing._round_source_rates,
        neighbours.Quantiser,
        neighbours.Shard,
        tiles._rebatch_by_tile,
        MinMaxHash,
    ]
    script = "import pickle, sys; sys.modules['reelmart'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(task_callables),
        check=True,
    )
