"""Jobs and queries that wire sources, operators and sinks together."""
