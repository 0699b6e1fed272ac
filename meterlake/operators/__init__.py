"""DataFrame transformations.

An argument named ``silver`` holds valid trips with their features, as returned by ``silver.transform_to_silver``.
An argument named ``trips`` holds meter records that may be invalid.

Most operators are lazy and only build a query plan. Those that iterate, reuse an aggregate or measure the size of
a join input run that step eagerly and materialize the result in the cluster's checkpoint directory.
"""
