"""Run operators over a topic with Structured Streaming, with recovery after shutdowns and crashes."""
