"""Default parameters shared by several jobs."""

SEED = 42

# Window size, in rows, of the index's moving average.
MOVING_AVERAGE_ROWS = 10

# Length of an encoded sentence, and the percentage of the training file assigned to the training split.
SEQUENCE_LENGTH = 300
TRAIN_PERCENT = 90

# Embedding dimension, and the standard deviation of randomly initialized embeddings.
EMBEDDING_DIMENSION = 200
EMBEDDING_STDDEV = 0.08
