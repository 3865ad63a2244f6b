"""strata: a layered retail analytics library on Apache Spark.

Raw operational extracts (customers, orders, order lines, products, stores,
inventory, payments and clickstream events) are refined in three layers:

* bronze - the raw columns exactly as read, plus a load stamp;
* silver - cleaned, validated and enriched rows;
* gold   - business marts (revenue, customer value, product and store
  performance, payment analytics, funnels, inventory alerts, daily activity).

Around the layers sit incremental loads, type-2 history, data-quality checks,
streaming maintenance of the marts and a set of analytical jobs over the same
tables. Everything is expressed with the DataFrame API so that Catalyst plans
it and the work runs on the executors.
"""

from strata.config import DEFAULT_AS_OF, DEFAULT_RUN_TS, RunClock

__all__ = ["DEFAULT_AS_OF", "DEFAULT_RUN_TS", "RunClock"]
