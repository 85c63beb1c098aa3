"""reviewlake: review-site analytics and table maintenance on Apache Spark.

Rating roll-ups, ranked catalogs, reviewer activity, name search, paging,
nested detail documents, validation and constraint-checked batches of
inserts, updates and deletes, all expressed as DataFrame plans over the
``users``, ``products`` and ``reviews`` snapshots and the site's request logs.
"""

__all__ = ["schemas", "session"]
