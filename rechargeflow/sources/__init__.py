"""Readers for recharge logs, queue messages and the province dictionary."""

from rechargeflow.sources.logs import read_recharge_log
from rechargeflow.sources.messages import read_message_stream, read_messages
from rechargeflow.sources.dictionary import (
    dictionary_tokens,
    load_dictionary,
    parse_dictionary,
    read_province_lines,
)

__all__ = [
    "dictionary_tokens",
    "load_dictionary",
    "parse_dictionary",
    "read_message_stream",
    "read_messages",
    "read_province_lines",
    "read_recharge_log",
]
