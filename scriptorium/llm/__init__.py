"""Operations of a pipeline that prepares text for training language models.

Each module holds one operator with its own general interface; ``queries`` applies the
operators to whole tables and returns plain columns.
"""
