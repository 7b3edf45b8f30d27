"""DataFrame -> DataFrame transforms.  They read and write nothing; the
``plans`` and ``streaming`` packages wire them to tables."""
