"""goalline: football match analytics on Apache Spark.

Land raw results and API documents, clean them into a match table, build
point-in-time team features with window functions, score over/under goal
probabilities with Poisson models, and evaluate, backtest and monitor the
published predictions. Every operator is a ``DataFrame -> DataFrame`` function
that runs over many leagues at once.
"""

__all__ = ["session"]
