"""tessera: sentence ranking and k-means clustering as Spark DataFrame jobs.

Two families of work live here:

* text — number and tokenize sentences, count words per position, estimate each
  word's probability at its position, score sentences by the exact product of
  those probabilities, rank them, and keep a positional inverted index;
* points — parse and validate numeric records, load and update a keyed table of
  ten-value points stored in two column families, and cluster it with seeded,
  resumable k-means that only moves centers whose shift exceeds a threshold.

Every operator is a plain function from DataFrames to a DataFrame so that
Catalyst plans the whole pipeline; see ``tessera.operators``.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming", "session"]
