"""Live tables maintained by Structured Streaming.

Bills arrive weeks after their orders, so no job uses a watermark and late data is never dropped. Each
`start_` function starts one job, which publishes to its own store.
"""
