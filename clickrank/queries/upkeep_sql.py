"""SQL equivalents of the incremental update queries that do not require training."""

from clickrank.queries.rates_sql import FIT_STATS
from clickrank.queries.recommendations_sql import RECOMMEND_FROM_SAVED_MODEL
from clickrank.queries.shared_sql import with_appended_sends

UPDATE_SERVING_MODEL = with_appended_sends(RECOMMEND_FROM_SAVED_MODEL)

REFIT_GROWN_STATS = with_appended_sends(FIT_STATS)
