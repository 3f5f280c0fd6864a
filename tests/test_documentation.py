import re
from pathlib import Path

from siftyard import cli

ROOT = Path(__file__).parents[1]


def test_readme_examples_run(spark, tiny_sample_dir):
    examples = re.findall(
        r"```python\n(.*?)```", (ROOT / "README.md").read_text(), re.DOTALL
    )
    assert examples
    exec("\n".join(examples), {"spark": spark, "data_dir": tiny_sample_dir})


def test_every_job_and_query_is_documented():
    documented_names = re.findall(
        r"^\| `([\w-]+)`", (ROOT / "docs/jobs.md").read_text(), re.MULTILINE
    )
    assert sorted(documented_names) == sorted([*cli.get_commands(), *cli.get_queries()])
