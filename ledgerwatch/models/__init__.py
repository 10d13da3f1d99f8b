"""Models that rank flags, accounts and transfers for investigation.

Each job publishes three tables under its own name in the output directory: the fitted `model`, the
`scores` produced by the saved model, and their `quality` measured on held-out labels.
"""
