"""CLI entry point for ``python -m noticemill`` and spark-submit."""

from noticemill.cli import main

if __name__ == "__main__":
    main()
