"""Expressions that classify `http_status`. A null status means no response was received."""

from pyspark.sql import Column
from pyspark.sql import functions as F

FIRST_ERROR_STATUS = 400
_FIRST_SERVER_ERROR_STATUS = 500


def is_success() -> Column:
    """Check whether the request succeeded, regardless of the response body. Never null."""
    status = F.col("http_status")
    return status.isNotNull() & (status < FIRST_ERROR_STATUS)


def failure_reason() -> Column:
    """Classify a failure as 'no_answer', 'client_error' or 'server_error'; null on success."""
    status = F.col("http_status")
    return (
        F.when(status.isNull(), "no_answer")
        .when(status >= _FIRST_SERVER_ERROR_STATUS, "server_error")
        .when(status >= FIRST_ERROR_STATUS, "client_error")
    )
