"""Fixed vocabularies and defaults shared by every job."""

from __future__ import annotations

# Raw traffic medium (lower-cased, outer white space stripped) to marketing
# channel. Any medium not listed maps to OTHER_CHANNEL.
MEDIUM_TO_CHANNEL: dict[str, str] = {
    "organic": "organic_search",
    "cpc": "paid_search",
    "(direct)": "direct",
    "(none)": "direct",
    "social": "social",
    "email": "email",
    "referral": "referral",
    "display": "display",
    "affiliate": "affiliate",
}
OTHER_CHANNEL = "other"

# Integer ids of the nine channels, as the sequence model encodes them.
CHANNEL_IDS: dict[str, int] = {
    "organic_search": 0,
    "paid_search": 1,
    "direct": 2,
    "referral": 3,
    "other": 4,
    "social": 5,
    "email": 6,
    "display": 7,
    "affiliate": 8,
}
KNOWN_CHANNELS: tuple[str, ...] = tuple(CHANNEL_IDS)
MAX_CHANNEL_ID = max(CHANNEL_IDS.values())

# Defaults applied to missing traffic fields of a hit.
DEFAULT_MEDIUM = "(none)"
DEFAULT_SOURCE = "(direct)"

# Event name that marks a conversion (compared case-sensitively).
CONVERSION_EVENT = "purchase"
# Event parameter that carries the session id.
SESSION_PARAM = "ga_session_id"

# Separator of text paths and of pipe-joined channel lists in text exports.
PATH_SEPARATOR = " > "
LIST_SEPARATOR = "|"

MIN_TOUCHPOINTS = 2
MAX_SEQUENCE_LENGTH = 8
SEQUENCE_PERCENTILE = 0.95
PAD_VALUE = -1.0

# Markov chain states that wrap every journey.
START_STATE = "(start)"
CONVERSION_STATE = "(conversion)"
NULL_STATE = "(null)"

# Rule-model parameters.
TIME_DECAY_RATE = 0.5
TIME_DECAY_PERIOD = 7
POSITION_END_WEIGHT = 0.4
SHAPLEY_MAX_COALITION = 4

# Model columns of the side-by-side comparison, in display order.
STATISTICAL_MODELS: tuple[str, ...] = (
    "first_click",
    "last_click",
    "linear",
    "time_decay",
    "position_based",
    "markov",
    "shapley",
)
RULE_MODELS: tuple[str, ...] = STATISTICAL_MODELS[:5]
SEQUENCE_MODEL_COLUMN = "lstm_deep_learning"

# Thresholds, in percentage points, of the comparison reports. Comparisons
# are strict: a delta equal to the threshold is "similar" / "maintain".
VALUATION_THRESHOLD = 1.0
DIGEST_THRESHOLD = 0.5
BUDGET_THRESHOLD = 2.0
UNCERTAINTY_THRESHOLD = 5.0
