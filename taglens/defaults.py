"""Default settings, which can be overridden by job arguments. All thresholds are exclusive."""

# Number of tags used as features, and number of top classes kept per photo.
VOCAB_SIZE = 1000
TOP_K = 5

# Score thresholds for a confident prediction, and for treating a class as present in a photo.
MIN_CONFIDENT_SCORE = 0.5
MIN_DISPLAY_SCORE = 0.2

# A group needs more entries than this to be reported.
MIN_ENTRIES = 1

# A class needs more predictions than this to be eligible for model training.
MIN_SUPPORT = 3

# Default target classes to train models for.
TARGETS = (330, 364)

TRAIN_FRACTION = 0.7
SEED = 42

# Unbounded lists are paginated into rows of this many elements.
PAGE_SIZE = 1000

# Batch size for classifying and storing images. An interrupted run loses at most one batch.
BYTES_PER_BATCH = 256 * 2**30
