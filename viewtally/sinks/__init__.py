"""Report writers: headerless, unquoted tab-separated page and language reports."""
