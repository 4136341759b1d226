"""DataFrame operators of the recommendation job.

* ``lists``        -- keying, subtracting, joining and auditing item lists
* ``lookups``      -- decoding key-to-id lookup cells and reconciling them
* ``model_checks`` -- factor vector validation and tied vectors
* ``topk``         -- blocked exact top-k scoring
* ``approx_topk``  -- cluster-skipping top-k for very large catalogues
* ``recs``         -- from ranked picks to packed, published strings
* ``ratings``      -- rating counts, model evaluation and training
* ``basics``       -- small general transformations (squares, overrides)
* ``sizing``       -- measured, size-checked broadcasts
"""
