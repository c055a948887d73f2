"""Multi-step jobs: the end-to-end lake pipeline and maintenance of the processed layer."""
