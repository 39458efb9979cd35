"""End-to-end jobs: load, clean and publish tables, merge later exports, and
one function per registered query taking a session and the exports folder."""
