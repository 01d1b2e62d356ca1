"""The load pipeline: parse the flat feed, normalize it into five tables and publish them."""
