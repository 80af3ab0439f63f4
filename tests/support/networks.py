"""A minimal ONNX model, encoded directly as protobuf fields because the dependencies include no ONNX writer."""


def _encode_varint_field(field_number, value):
    return bytes([field_number << 3, value])


def _encode_length_delimited_field(field_number, *parts):
    payload = b"".join(parts)
    return bytes([field_number << 3 | 2, len(payload)]) + payload


def make_channel_mean_network():
    """Build an ONNX model whose three output features are the per-channel means of its input."""
    float_tensor = _encode_length_delimited_field(
        2, _encode_length_delimited_field(1, _encode_varint_field(1, 1))
    )
    node = _encode_length_delimited_field(
        1,
        _encode_length_delimited_field(1, b"x"),
        _encode_length_delimited_field(2, b"y"),
        _encode_length_delimited_field(4, b"GlobalAveragePool"),
    )
    graph_io = _encode_length_delimited_field(
        11, _encode_length_delimited_field(1, b"x"), float_tensor
    ) + _encode_length_delimited_field(
        12, _encode_length_delimited_field(1, b"y"), float_tensor
    )
    return (
        _encode_varint_field(1, 8)
        + _encode_length_delimited_field(
            7, node, _encode_length_delimited_field(2, b"means"), graph_io
        )
        + _encode_length_delimited_field(8, _encode_varint_field(2, 13))
    )
