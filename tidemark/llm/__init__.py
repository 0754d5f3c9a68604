"""Operations of a training-data pipeline over documents, web pages and conversations.

Functions of this package that run inside tasks travel with them, so workers need no copy of it.
"""

from tidemark.functions.shipping import ship_by_value

ship_by_value(__name__)
