import os
import re
from pathlib import Path

from siftyard import llm


def test_readme_examples_run(spark, tiny_sample_dir, tmp_path):
    readme = Path(llm.__file__).with_name("README.md").read_text()
    namespace = {
        "spark": spark,
        "data_dir": tiny_sample_dir,
        "token_dir": str(tmp_path),
        "tokenizer_file": os.path.join(
            os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
        ),
    }
    exec("\n".join(re.findall(r"```python\n(.*?)```", readme, re.DOTALL)), namespace)
    assert namespace["first_document"][-1] == 50_256
