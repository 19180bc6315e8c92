"""Default list sizes, model hyperparameters and dates. Jobs expose those they use as parameters."""

from datetime import date

# Number of products in the global best-seller list, and in all other lists.
HOT_LIST_SIZE = 100
LIST_SIZE = 30

# Peer groups (k-means).
NUM_PEER_GROUPS = 40
KMEANS_ITERATIONS = 20

# Matrix factorization (alternating least squares).
ALS_FACTORS = 10
ALS_ITERATIONS = 20
ALS_REGULARISATION = 0.01

# A session ends when the gap between a customer's consecutive actions exceeds this.
SESSION_GAP_SECONDS = 1800

SEED = 7

# The run date: ages, decay and ranking features are computed as of the start of this day.
AS_OF = date(2024, 6, 1)
# Backtests and the ranking model train on data before this date and are evaluated on the
# following LABEL_DAYS.
CUTOFF = date(2024, 5, 18)
LABEL_DAYS = 14
# Customers registered on or after this date are new to the saved id map and feature settings.
NEW_SINCE = date(2024, 1, 1)
# The initial stored peer groups are fitted on data before this date.
FIRST_CLUSTERING_DATE = date(2024, 3, 1)
# Stored interest scores are backfilled in one batch before this date, then updated daily.
DAILY_START_DATE = date(2024, 5, 29)
