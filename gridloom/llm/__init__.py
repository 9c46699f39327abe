"""Operators that prepare text corpora for language-model training.

Each module holds one operator on Spark DataFrames; ``queries`` applies them to
the ``documents`` table. Shared conventions:

* A word is a maximal run of bytes other than space and tab to carriage return.
* A null text counts as an empty one unless an operator says otherwise.
* Result columns replace input columns of the same name (in any case).
* NumPy and Arrow code runs inside tasks on bounded slices of rows; Spark
  partitions, shuffles and spills the data.
* Whatever is read twice is written below ``spark.checkpoint.dir``, so a lost
  executor never loses it.
"""
