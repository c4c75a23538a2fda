"""Topic sources (batch and streaming scans) and result sinks."""
