"""DataFrame-to-DataFrame operators of the pipeline, from raw layer to marts."""
