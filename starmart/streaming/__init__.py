"""Structured Streaming jobs that incrementally update tables as files arrive.

Data can arrive arbitrarily late and must never be dropped, so there are no watermarks. Job state is
kept in month-partitioned tables, and each micro-batch reads only the months it affects.
"""
