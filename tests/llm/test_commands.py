"""Smoke tests for every corpus CLI command. The email address in the test documents is fictitious."""

import pytest

from keytide.llm.__main__ import main
from keytide.llm.queries import byte_vocabulary, get_tokenizer_path
from tests.llm.made_up_corpus import documents, prose

TOKENIZER_ARGS = ["--tokenizer", byte_vocabulary().path]
# Maps each command to (extra arguments, aggregate expression over its output, expected value).
COMMANDS = {
    "drop-low-quality": (["--labels", "{input}"], "count(*)", 2),
    "drop-repeated-lines": (
        ["--min-docs", "2", "--min-chars", "1"],
        "count_if(text = '')",
        1,
    ),
    "drop-near-copies": ([], "count(*)", 2),
    "drop-contaminated": (["--benchmark", "{input}"], "count(*)", 0),
    "mask-personal-data": ([], "count_if(text LIKE '%<email>%')", 1),
    "scan-licenses": ([], "count_if(family = 'proprietary')", 1),
    "count-tokens": (
        ["--model", get_tokenizer_path("piece_bpe_32k.model")],
        "count_if(n_tokens > 0)",
        3,
    ),
    "pack": ([*TOKENIZER_ARGS, "--capacity", "4096"], "max(size(doc_ids))", 3),
    "write-tokens": (TOKENIZER_ARGS, "count(data)", 3),
    "shard": (["--max-bytes", "10"], "count(DISTINCT shard_id)", 3),
}


@pytest.mark.parametrize("command", COMMANDS)
def test_command_writes_expected_output(spark, tmp_path, command):
    input_path = str(tmp_path / "input")
    output_path = str(tmp_path / "output")
    docs_df = documents(
        spark, [prose(1), prose(1), "Ask jo@example.org.\nAll rights reserved."]
    )
    docs_df.selectExpr("*", "doc_id AS item_id", "1 AS quality").write.parquet(
        input_path
    )
    extra_args, agg_expr, expected = COMMANDS[command]
    main(
        [
            command,
            "--input",
            input_path,
            "--output",
            output_path,
            *(arg.format(input=input_path) for arg in extra_args),
        ]
    )
    output_df = spark.read.parquet(
        f"{output_path}/tokens" if command == "write-tokens" else output_path
    )
    assert output_df.selectExpr(agg_expr).first()[0] == expected
