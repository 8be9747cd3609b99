"""Domain values of the payment data.

The canonical spellings below are the values the exact-match rules accept;
anything else (case, padding, retired providers) is reported by the audits.
"""

# Countries the attempts come from.
COUNTRIES = ["Austria", "Germany", "Switzerland"]

# Payment service providers, cheapest first (fees and priorities themselves
# come from the psp_fees table).
PROVIDERS = ["Simplecard", "UK_Card", "Moneycard", "Goldcard"]

# Card schemes.
CARDS = ["Visa", "Master", "Diners"]

# Provider chosen when no candidate has a usable score.
DEFAULT_PROVIDER = "Simplecard"

# A provider whose score lies less than this below the best still qualifies.
TOLERANCE = 0.1

# Change of a success rate or mean probability that triggers a retrain.
DRIFT_THRESHOLD = 0.05

# New attempts a batch needs before models are refitted.
MIN_NEW_ROWS = 100

# Holdout share and seed of the train/test split.
TEST_SHARE = 0.3
SEED = 42
