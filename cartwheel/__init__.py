"""cartwheel: product analytics and unit economics of an order-and-delivery
service, written as Spark DataFrame jobs.

Layout:

* ``sources``   - fixed input schemas and snapshot reads of the raw tables.
* ``functions`` - column-level helpers: exact decimal ratios, tariffs, VAT.
* ``operators`` - reusable DataFrame -> DataFrame building blocks.
* ``plans``     - the reports and jobs composed from the operators, each with
  a job entry point ``(spark, root) -> DataFrame``.
* ``streaming`` - incremental and Structured Streaming versions of the jobs.
"""

__version__ = "0.1.0"
