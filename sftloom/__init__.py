"""sftloom: Spark-native data work around supervised fine-tuning of language models.

Operators are plain functions over DataFrames (usable with ``df.transform``):
record cleaning and exact train/eval splits, prompt templates, token-array
operators, batch inference, evaluation metrics and training-log analysis.
Jobs in :mod:`sftloom.plans` read a folder of tables and compose them.
"""

__version__ = "0.1.0"
