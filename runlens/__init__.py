"""runlens: Spark jobs over machine-learning experiment metadata.

Reports, audits, validated writes and streams over models, versions,
training runs, hyperparameters, evaluation snapshots, datasets, artifacts,
deployments and the people behind them.
"""

__version__ = "0.1.0"
