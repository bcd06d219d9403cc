"""Running reports as checkpointed Structured Streaming queries."""

from rechargeflow.streaming.runner import (
    BatchWriter,
    StreamJob,
    start_batch_stream,
    start_file_stream,
    trigger_options,
)

__all__ = ["BatchWriter", "StreamJob", "start_batch_stream", "start_file_stream", "trigger_options"]
