"""Writers. Each sink is a transform that shapes the payload plus a thin writer that batches per
partition; keyed writes are upserts, so repeating a batch after a failure is safe."""
