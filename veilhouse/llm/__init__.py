"""Operators that prepare a corpus for training language models.

| Module | What it does |
|---|---|
| `language_model` | Scores texts with a recurrent model trained on the corpus. |
| `toxicity` | Detects toxic texts with a bidirectional recurrent classifier. |
| `bpe` | Encodes texts as byte-level BPE token ids and decodes them. |
| `neighbours` | Runs maximum inner product search using posting lists. |
| `mixing` | Upsamples and downsamples documents to reach each source's target proportion. |
| `jaccard` | Clusters near-duplicate texts by the overlap of their word shingles. |
| `pii` | Detects and redacts personal identifiers, including obfuscated ones. |
| `vector_dedup` | Clusters near-duplicate vectors by cosine similarity. |
| `warc` | Writes indexed web archives and reads selected records from them. |
| `passages` | Deduplicates passages across the corpus, keeping the first occurrence. |

Operators that add columns preserve all other columns, regardless of name; an output column replaces
an input column of the same name. Most operators read their input more than once, so pass a
materialized table rather than an expensive or non-deterministic plan. Intermediate results are
written under ``spark.checkpoint.dir``.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
