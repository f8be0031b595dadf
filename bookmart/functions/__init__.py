"""Column expressions shared by the models, using only built-in Spark functions.

Longer expressions are written as SQL strings to reduce planning overhead. A SQL string needs one
JVM call, whereas each `Column` operator needs about a dozen, and streaming jobs rebuild their
plans for every micro-batch.
"""
