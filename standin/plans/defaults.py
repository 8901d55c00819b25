"""Default reporting periods and job settings."""

from datetime import date

from standin.feature_spec import FeatureSpec
from standin.models.learner import BoostSettings
from standin.periods import Lookback, period_range

QUARTERLY = Lookback("Q")
MONTHLY = Lookback("M")

FIRST_MONTH = date(2015, 4, 1)
LAST_MONTH = date(2018, 3, 1)
ALL_MONTHS = period_range(FIRST_MONTH, LAST_MONTH)
ANCHORS = period_range("2016-03", LAST_MONTH, QUARTERLY.stride)

# The target period, the three training anchors, and the quarters of a long reporting gap.
TARGET = date(2017, 6, 1)
TRAINING_ANCHORS = QUARTERLY.before(TARGET)
GAP_QUARTERS = period_range(TARGET, LAST_MONTH, QUARTERLY.stride)

# Jobs whose periods do not imply a horizon use the standard training set's categorical encoding.
DICTIONARY_HORIZON = TRAINING_ANCHORS[-1]

STANDARD_FEATURES = FeatureSpec()
MONTHLY_FEATURES = FeatureSpec("monthly", periodicity="M")
COMBINED_FEATURES = FeatureSpec("combined", cohort="combined")

# For jobs that skip hyperparameter search: close to the tuned result at a fraction of the cost.
ROUTINE_BOOSTING = BoostSettings(
    rounds=20, learning_rate=0.15, max_depth=3, min_leaf_weight=10
)

# The submitted scenario whose estimates are used to impute sales for missing suppliers.
FEEDBACK_SCENARIO = "desk_a"

# A month's initial close is at the start of this day of the following month.
CLOSING_DAY = 21
