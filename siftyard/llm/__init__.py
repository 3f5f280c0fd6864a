"""Training corpus preparation: deduplication, filtering, data mixing and token files.

Nothing else in the library depends on this package. Its operators follow these conventions:

* Null text is treated as an empty string, and text is never truncated.
* An empty input DataFrame produces an empty result.
* Other columns pass through, unless overwritten by an output column with the same name.
* Intermediate tables use the shared checkpoint directory, so executor loss only reruns its tasks.
"""
