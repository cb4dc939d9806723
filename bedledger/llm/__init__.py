"""Operators for preparing text corpora: quality rules, language, near
duplicates, benchmark leaks, tokens, main text of pages, scoring and sharding.
Nothing outside this subpackage imports it."""
