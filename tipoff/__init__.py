"""tipoff: Spark jobs for head-to-head team game logs.

Ingest and clean landed game-log extracts, profile them, derive pre-game
features that never see the result they predict, and train and evaluate
win-probability classifiers, all as Spark DataFrame and MLlib jobs.
"""

__version__ = "0.1.0"
