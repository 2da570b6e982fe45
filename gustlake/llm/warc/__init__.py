"""Web archives (WARC 1.1): writing pages as captures, reading records and reassembling them."""
