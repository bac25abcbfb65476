"""Tests that the documentation lists every streaming job and query and that its examples run."""

import re
from pathlib import Path

from keytide.cli.streaming_commands import STREAMING_JOBS
from tests.compare import assert_rows_equal
from tests.feeding import collect_in_log_order, sale
from tests.queries import QUERIES

ROOT = Path(__file__).parents[1]
README = (ROOT / "README.md").read_text()


def test_every_job_and_query_is_listed():
    assert [name for name in STREAMING_JOBS if f"`{name}`" not in README] == []
    assert set(
        re.findall(r"^\| `(\w+)`", (ROOT / "docs/queries.md").read_text(), re.MULTILINE)
    ) == set(QUERIES)


def test_readme_python_examples_run(spark, feed):
    feed.send(("ana", sale("peru", 5.0)), ("ana", sale("chile", 2.0)))
    namespace = {"spark": spark, "topic_path": str(feed.input)}
    namespace |= {
        "output_path": feed.config.output,
        "checkpoint_path": feed.config.checkpoint,
    }
    for example in re.findall(r"```python\n(.*?)```", README, re.DOTALL):
        exec(example, namespace)
    assert_rows_equal(namespace["totals"], [("peru", 0, 0.0), ("chile", 1, 2.0)])
    assert (
        collect_in_log_order(feed.config.read_topic(spark, "largest-sales", "double"))
        == [("ana", 5.0)] * 2
    )
