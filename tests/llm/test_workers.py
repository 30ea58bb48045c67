"""Corpus jobs whose Python workers cannot import this package, as on a cluster that only has Spark."""

import os
import subprocess
import sys
from pathlib import Path

from tests.conftest import data_dir

JOBS = """
import sys
from pyspark.sql import SparkSession, functions as F

root, tables, checkpoints = sys.argv[1:]
spark = (SparkSession.builder.master("local[4]").config("spark.sql.shuffle.partitions", "4")
         .config("spark.ui.enabled", "false").config("spark.checkpoint.dir", checkpoints).getOrCreate())

@F.udf("boolean")
def importable(_):
    import importlib.util
    return importlib.util.find_spec("tillroll") is not None

assert not spark.range(1).select(importable("id")).first()[0]
sys.path.insert(0, root)  # of this process only
import corpus_pipeline
from tillroll.llm import (byte_pairs, exact_copies, main_text, manifest, near_copies, passages, quality, secrets,
                          source_mix, toxicity, url_rules, vector_copies, whitening)

for job in (byte_pairs.token_digests, exact_copies.exact_copies, main_text.page_texts, manifest.document_manifest,
            near_copies.near_copies, passages.repeated_passages, quality.document_quality, secrets.document_secrets,
            source_mix.mixed_documents, toxicity.document_toxicity, url_rules.url_verdicts, vector_copies.near_vectors,
            whitening.whitened_embeddings, corpus_pipeline.run):
    print(job.__name__, job(spark, tables).count(), flush=True)
"""


def test_jobs_run_on_workers_without_the_package(tmp_path):
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    command = [sys.executable, "-c", JOBS, str(Path(__file__).resolve().parents[2]), data_dir("sf0.001"), str(tmp_path / "checkpoints")]
    done = subprocess.run(command, cwd=tmp_path, env=env, capture_output=True, text=True, timeout=1200)
    assert done.returncode == 0, done.stdout + done.stderr[-3000:]
    assert len(done.stdout.split("\n")) == 15
