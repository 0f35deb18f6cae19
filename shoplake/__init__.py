"""shoplake: Spark-native purchase and support-chat analytics.

Two families of batch jobs built only from DataFrame and SQL expressions:

* purchase analysis over a shop's raw purchase export (what was bought next,
  who bought only a given pair, what followed a first purchase, top products
  per category by list-price revenue, mean delay between two products);
* support-chat ingestion over landed API payloads (flatten nested JSON into
  tags and conversation records, keep the latest version per chat, clean HTML
  entities, flag phrases, upsert into day-partitioned final tables, with run
  logs, incremental windows, quarantine and a streaming form of the merge).
"""

__all__ = ["session", "schemas"]
