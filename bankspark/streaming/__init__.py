"""Structured Streaming jobs. Late data is never dropped, and results are independent of micro-batch boundaries."""

from bankspark.streaming.balances import stream_card_balances
from bankspark.streaming.settlement import stream_fee_settlement
from bankspark.streaming.trails import stream_statement_lines, stream_status_audit
from bankspark.streaming.withdrawals import (
    stream_daily_withdrawal_limits,
    stream_velocity_blocks,
)

__all__ = [
    "stream_card_balances",
    "stream_daily_withdrawal_limits",
    "stream_fee_settlement",
    "stream_statement_lines",
    "stream_status_audit",
    "stream_velocity_blocks",
]
