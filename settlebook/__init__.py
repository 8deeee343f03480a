"""Trade, settlement and service-level analytics for a bank's back office, on Apache Spark."""

from settlebook.book import Book
from settlebook.session import get_session

__all__ = ["Book", "get_session"]
