"""Shared logic for request jobs: read pending requests, record a receipt for each and log refusals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from bankspark.functions.columns import alias_columns
from bankspark.sources.run import Run

REFUSED_REQUESTS = "refused_requests"


def receipts_table_name(request_type: str) -> str:
    """Return the name of the receipts table for a request type."""
    return f"{request_type}_receipts"


class RequestRefusedError(Exception):
    """Raised when a job refuses a request in strict mode. No changes are committed."""


class RequestRun(Run):
    """A run that processes requests of a single type.

    Receipts are committed together with the resulting data changes, and requests that already have
    a receipt are skipped. This makes processing idempotent across interruptions, reruns and
    duplicate deliveries.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        target: str | None,
        request_type: str,
        strict: bool,
    ):
        super().__init__(spark, source, target)
        self._request_type = request_type
        self.receipts_table = receipts_table_name(request_type)
        self._strict = strict

    def open_requests(self, *columns: str) -> DataFrame:
        """Return the deduplicated requests that have no receipt yet."""
        backlog = self.bank.requests(self._request_type, *columns).filter(
            self.backlog("requests", self._request_type)
        )
        return self.not_yet_in(self.receipts_table, backlog, "request_id")

    def decide(self, receipts: DataFrame, *accepted_outcomes: str) -> DataFrame:
        """Record the receipts and split them by ``outcome``: log the refused ones and return the accepted ones."""
        receipts = self.record(self.receipts_table, receipts)
        is_accepted = col("outcome").isin(*accepted_outcomes)
        refused = receipts.filter(~is_accepted).select(
            "request_id",
            *alias_columns(request_type=lit(self._request_type), reason="outcome"),
        )
        if self._strict and (first_row := refused.orderBy("request_id").first()):
            raise RequestRefusedError(
                f"{first_row.request_type} request {first_row.request_id}: {first_row.reason}"
            )
        self.append(REFUSED_REQUESTS, refused)
        return receipts.filter(is_accepted)

    def finish(self, *columns: str) -> DataFrame:
        """Commit the run and return ``request_id`` and the given columns for all receipts of this type so far."""
        self.commit()
        return self.bank.table(self.receipts_table).select("request_id", *columns)
