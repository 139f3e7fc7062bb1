-- The directory of each routable key. The CRC-32 is worked out bit by bit, lowest bit of each byte first.
SELECT resource_key,
       concat_ws('/', data_root, nullif(crc[1:2], ''), nullif(crc[3:4], ''), nullif(crc[5:6], ''), md5(resource_key))
           AS storage_dir
FROM (
    SELECT resource_key, data_root,
           printf('%x', xor(4294967295, list_reduce(
               [bits[i // 8 * 8 + 8 - i % 8]::BIGINT FOR i IN range(length(bits))],
               lambda total, b: xor(total >> 1, xor(total & 1, b) * 3988292384),
               4294967295
           ))) AS crc
    FROM (SELECT *, encode(resource_key)::BIT::VARCHAR AS bits FROM routes)
)
