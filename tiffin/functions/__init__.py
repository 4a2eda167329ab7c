"""Column expressions built from Spark's native functions (no Python UDFs)."""

from tiffin.functions.access_log import (
    ACCESS_LOG_FIELDS, ACCESS_LOG_PATTERN, access_log_field, access_log_time, is_access_log_line,
)
from tiffin.functions.links import ACTIVE_LINK_PATTERN, is_active_link, is_closed_link, is_shallow_link
from tiffin.functions.ratings import MIN_RATINGS, rate_out_of_5, ratings_mean, review_ratings
from tiffin.functions.text import commas_to_hash, line_breaks_to_space, literal_newlines_to_pipe, strip_non_ascii
from tiffin.functions.topics import is_valid_topic, row_json, topic_name

__all__ = [
    "ACCESS_LOG_FIELDS", "ACCESS_LOG_PATTERN", "ACTIVE_LINK_PATTERN", "MIN_RATINGS",
    "access_log_field", "access_log_time", "commas_to_hash",
    "is_access_log_line", "is_active_link", "is_closed_link", "is_shallow_link", "is_valid_topic",
    "line_breaks_to_space", "literal_newlines_to_pipe", "rate_out_of_5", "ratings_mean",
    "review_ratings", "row_json", "strip_non_ascii", "topic_name",
]
