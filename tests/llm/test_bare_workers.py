"""Operators must run where the executors can't import this package."""

import os
import subprocess
import sys

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
SCRIPT = """
import sys
sys.path.insert(0, sys.argv[1])  # of this process only; workers start without it
from pyspark.sql import SparkSession, functions as F
from barcast.llm import conversation_repair, language, line_dedup, packing, prefix_trie
from barcast.llm.tokens import read_vocabulary

spark = (
    SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2")
    .config("spark.checkpoint.dir", sys.argv[2] + "/scratch").getOrCreate()
)
probe = F.udf(lambda _: __import__("importlib.util").util.find_spec("barcast") is None, "boolean")
assert spark.range(1).select(probe("id")).first()[0]
docs = spark.createDataFrame([(i, f"The boat number {i} was late.", "en") for i in range(9)], "doc_id long, text string, lang string")
assert language.identify(docs, language.fit(docs)).where("lang_pred = 'en'").count() == 9
assert packing.pack_documents(docs, read_vocabulary(sys.argv[3]), window=64).agg(F.sum("doc_tokens")).first()[0] > 9
assert line_dedup.drop_repeated_lines(docs, batches=2).count() == 9
turns = docs.selectExpr("doc_id % 3 AS conv_id", "doc_id AS turn", "'user' AS role", "text")
assert conversation_repair.repair_conversations(turns).count() == 3
assert prefix_trie.prefix_trie(turns).count() == 10
print("done")
"""


def test_workers_without_the_package(tmp_path):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    run = subprocess.run(
        [sys.executable, "-c", SCRIPT, ROOT, str(tmp_path), vocabulary], cwd=tmp_path, env=env, capture_output=True, text=True, timeout=600
    )
    assert run.stdout.strip().endswith("done"), run.stderr[-3000:]
