"""Column functions shared by the jobs: text, JSON, time and binary codecs."""
